"""Schema, fault rules and display names for the tablet-press dataset."""

from millrace.functions.rules import Rule

# The 17 sensor measures, in the column order used by files and tables.
MEASURE_TYPES = {
    "temperature": "double",
    "pressure": "double",
    "vibration_x": "double",
    "vibration_y": "double",
    "vibration_z": "double",
    "rotation_speed": "bigint",
    "motor_current": "double",
    "oil_level": "double",
    "humidity": "bigint",
    "ambient_temperature": "double",
    "noise_level": "bigint",
    "tablet_weight": "double",
    "tablet_thickness": "double",
    "tablet_hardness": "double",
    "tooling_wear": "double",
    "tablet_output": "bigint",
    "production_rate": "bigint",
}
MEASURES = tuple(MEASURE_TYPES)
DOUBLE_MEASURES = tuple(
    name for name, dtype in MEASURE_TYPES.items() if dtype == "double"
)

# Full schema of a reading: timestamp, press ID and sensor measures.
VALUE_TYPES = {"reading_ts": "timestamp_ntz", "press_id": "bigint", **MEASURE_TYPES}
VALUES = tuple(VALUE_TYPES)
VALUES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in VALUE_TYPES.items())

# Maps each column to its field name in CSV headers and JSON records.
EXTERNAL_NAMES = {name: name for name in VALUES} | {"reading_ts": "timestamp"}

# Display names shown to annotators when they label a reading.
TITLES = {
    "reading_ts": "Timestamp",
    "press_id": "Press ID",
    **{name: name.replace("_", " ").title() for name in MEASURES},
}

# Fault labels and their thresholds, in label output order.
FAULT_RULES = (
    Rule("Overheating", ("temperature",), above=100),
    Rule("Pressure Issue", ("pressure",), above=200),
    Rule("Vibration Issue", ("vibration_x", "vibration_y", "vibration_z"), above=0.2),
    Rule("Low Oil Level", ("oil_level",), below=5),
    Rule("Tablet Weight Issue", ("tablet_weight",), below=0.5, above=1.5),
    Rule("Tablet Thickness Issue", ("tablet_thickness",), below=2, above=4),
    Rule("Tooling Wear Issue", ("tooling_wear",), above=0.1),
)

# Expected interval between readings from a press.
STEP_HOURS = 6
