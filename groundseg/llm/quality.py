"""Quality of documents: regularised logistic regression over words, punctuation runs and their neighbours."""

from __future__ import annotations

from groundseg.llm.linear import Recipe

#: Junk shows in punctuation, tables and repeated words more than in the words themselves.
QUALITY = Recipe(sequences=((), (1,)), symbols=True, repeats=True, alpha=1.0, l1=4.0, balance=0.5)
