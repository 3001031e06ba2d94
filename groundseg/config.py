"""Model constants of the spacecraft: states, orbit, packets, power and thermal.

Each value is a default; the operators take them as parameters.
"""

from __future__ import annotations

import math

# Operating states.
NOMINAL = "NOMINAL"
ECLIPSE = "ECLIPSE"
SAFE_MODE = "SAFE_MODE"
DOWNLINK_PASS = "DOWNLINK_PASS"
STATES = (NOMINAL, ECLIPSE, SAFE_MODE, DOWNLINK_PASS)

# Orbit: circular, non-rotating Earth.
EARTH_MU_KM3_S2 = 398600.0
EARTH_RADIUS_KM = 6371.0
DEFAULT_ALTITUDE_KM = 550.0
DEFAULT_INCLINATION_DEG = 53.0
DEFAULT_PERIOD_S = 5760.0
TWO_PI = 2.0 * math.pi
ECLIPSE_START_RAD = 0.64 * math.pi  # eclipse arc, both ends included
ECLIPSE_END_RAD = 1.36 * math.pi
DOWNLINK_HALF_WIDTH_RAD = 0.1  # downlink window: phase < 0.1 or > 2*pi - 0.1

# Safe mode lasts this many records before the spacecraft returns to NOMINAL.
SAFE_MODE_RECOVERY_TICKS = 30

# CCSDS space packets.
CDS_EPOCH_UNIX_MS = 946_728_000_000  # 2000-01-01 12:00:00 UTC
MS_PER_DAY = 86_400_000
PACKET_HEADER_BYTES = 12
APID_MASK = 0x7FF
SEQUENCE_MODULUS = 16384  # 14-bit sequence counter
MAX_USER_DATA_BYTES = 65_530  # data length field is a u16 holding total - 7
APID_HOUSEKEEPING = 100
APID_OBSERVATION = 101
APID_SCIENCE = 102
DOWNLINK_PREFIX = "DOWNLINK:"
SCIENCE_CADENCE_RECORDS = 10  # one science packet every 10th NOMINAL record

# Power budget per state: solar input W (low, high), load W, battery drift V/s.
SOLAR_W = {NOMINAL: (145.0, 155.0), DOWNLINK_PASS: (145.0, 155.0), SAFE_MODE: (120.0, 120.0), ECLIPSE: (0.0, 0.0)}
LOAD_W = {NOMINAL: 90.0, DOWNLINK_PASS: 105.0, SAFE_MODE: 20.0, ECLIPSE: 90.0}
BATTERY_RATE_V_S = {NOMINAL: 0.0005, DOWNLINK_PASS: 0.0005, SAFE_MODE: 0.001, ECLIPSE: -0.0005}
BATTERY_MIN_V = 22.0
BATTERY_MAX_V = 32.0
BATTERY_STEP_TOLERANCE_V = 0.11

# Thermal model per state: (target degC, rate per s) for cpu, battery, structure.
# A sample moves as T' = T + (target - T) * rate * dt.
THERMAL_MODEL = {
    NOMINAL: {"cpu": (38.0, 0.005), "battery": (22.0, 0.001), "structure": (-5.0, 0.001)},
    DOWNLINK_PASS: {"cpu": (60.0, 0.01), "battery": (25.0, 0.001), "structure": (10.0, 0.001)},
    SAFE_MODE: {"cpu": (25.0, 0.005), "battery": (18.0, 0.001), "structure": (0.0, 0.001)},
    ECLIPSE: {"cpu": (-20.0, 0.001), "battery": (-20.0, 0.001), "structure": (-40.0, 0.001)},
}
THERMAL_SENSORS = {"cpu": "cpu_temp_c", "battery": "battery_temp_c", "structure": "structure_temp_c"}
THERMAL_TOLERANCE_C = {"cpu": 0.3, "battery": 0.3, "structure": 0.5}

# Message log.
TELEMETRY_TOPIC = "satellite-telemetry"
APP_EVENTS_TOPIC = "my-topic"
LOG_PARTITIONS = 3
MAX_OFFSETS_PER_TRIGGER = 10_000
TRIGGER_INTERVAL_S = 30
