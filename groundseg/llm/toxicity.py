"""Toxicity of documents: follow-the-regularised-leader regression over words, word pairs and skip-pairs."""

from __future__ import annotations

from groundseg.llm.linear import Recipe

#: Each coordinate has its own learning rate; L1 keeps about a thousand weights of a million.
TOXICITY = Recipe(sequences=((), (1,), (2,)), alpha=2.0, l1=8.0, balance=0.5)
