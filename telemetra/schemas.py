"""Declared schemas and column lists for vehicle telemetry.

Every schema is declared, never inferred: a telemetry frame has 58 fields, the
detail streams are projections of it, and the window summaries share a common
key prefix.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOTOR = T.StructType(
    [
        T.StructField(name, T.IntegerType())
        for name in (
            "id",
            "status",
            "controller_temperature",
            "rev",
            "torque",
            "temperature",
            "voltage",
            "electric_current",
        )
    ]
)

INT = T.IntegerType()
INT_LIST = T.ArrayType(T.IntegerType())

# The 58 frame fields in their published order with their types.
FRAME_FIELDS: list[tuple[str, T.DataType]] = [
    ("vin", T.StringType()),
    ("timestamp", T.LongType()),
    ("car_status", INT),
    ("charge_status", INT),
    ("execution_mode", INT),
    ("velocity", INT),
    ("mileage", INT),
    ("voltage", INT),
    ("electric_current", INT),
    ("soc", INT),
    ("dc_status", INT),
    ("gear", INT),
    ("insulation_resistance", INT),
    ("motor_count", INT),
    ("motor_list", T.ArrayType(MOTOR)),
    ("fuel_cell_voltage", INT),
    ("fuel_cell_current", INT),
    ("fuel_cell_consume_rate", INT),
    ("fuel_cell_temperature_probe_count", INT),
    ("fuel_cell_temperature", INT),
    ("fuel_cell_max_temperature", INT),
    ("fuel_cell_max_temperature_probe_id", INT),
    ("fuel_cell_max_hydrogen_consistency", INT),
    ("fuel_cell_max_hydrogen_consistency_probe_id", INT),
    ("fuel_cell_max_hydrogen_pressure", INT),
    ("fuel_cell_max_hydrogen_pressure_probe_id", INT),
    ("fuel_cell_dc_status", INT),
    ("engine_status", INT),
    ("crankshaft_speed", INT),
    ("fuel_consume_rate", INT),
    ("alarm_level", INT),
    ("alarm_sign", INT),
    ("custom_battery_alarm_count", INT),
    ("custom_battery_alarm_list", INT_LIST),
    ("custom_motor_alarm_count", INT),
    ("custom_motor_alarm_list", INT_LIST),
    ("custom_engine_alarm_count", INT),
    ("custom_engine_alarm_list", INT_LIST),
    ("other_alarm_count", INT),
    ("other_alarm_list", INT_LIST),
    ("battery_count", INT),
    ("battery_pack_count", INT),
    ("battery_voltages", INT_LIST),
    ("battery_temperature_probe_count", INT),
    ("battery_pack_temperature_count", INT),
    ("battery_temperatures", INT_LIST),
    ("max_voltage_battery_pack_id", INT),
    ("max_voltage_battery_id", INT),
    ("max_voltage", INT),
    ("min_voltage_battery_pack_id", INT),
    ("min_voltage_battery_id", INT),
    ("min_voltage", INT),
    ("max_temperature_subsystem_id", INT),
    ("max_temperature_probe_id", INT),
    ("max_temperature", INT),
    ("min_temperature_subsystem_id", INT),
    ("min_temperature_probe_id", INT),
    ("min_temperature", INT),
]

FRAME_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FRAME_FIELDS])
FRAME_COLUMNS: list[str] = [n for n, _ in FRAME_FIELDS]

# The first twelve frame fields, shared by several detail streams.
CORE = [
    "vin",
    "timestamp",
    "car_status",
    "charge_status",
    "execution_mode",
    "velocity",
    "mileage",
    "voltage",
    "electric_current",
    "soc",
    "dc_status",
    "gear",
]

# Register attributes attached to summaries: all five, or the three that the
# electrical summaries carry.
DIM5 = ["trademark", "company", "power_type", "charge_type", "category"]
DIM3 = ["trademark", "charge_type", "category"]

# Leading columns of every window summary.
WINDOW_KEY = ["stt", "edt", "cur_date", "vin"]

CAR_INFO_FIELDS = ["id", *DIM5]
DATE_CODE_FIELDS = ["dic_id", "dic_code", "code_date"]

# Columns of the two loaded summary tables, without the load bookkeeping.
ALERT_SUMMARY_COLUMNS = [*WINDOW_KEY, *DIM5, "alert_level", "alert_ct"]
MOTOR_SUMMARY_COLUMNS = [
    *WINDOW_KEY,
    *DIM5,
    "motor_max_temperature",
    "control_max_temperature",
    "motor_acc_temperature",
    "control_acc_temperature",
    "motor_acc_ct",
]
