-- Frames carrying an alert, every copy kept.
select "vin", "timestamp", "car_status", "charge_status", "execution_mode", "velocity", "mileage", "voltage", "electric_current", "soc", "dc_status", "gear", "insulation_resistance", "motor_count", "motor_list", "fuel_cell_voltage", "fuel_cell_current", "fuel_cell_consume_rate", "fuel_cell_temperature_probe_count", "fuel_cell_temperature", "fuel_cell_max_temperature", "fuel_cell_max_temperature_probe_id", "fuel_cell_max_hydrogen_consistency", "fuel_cell_max_hydrogen_consistency_probe_id", "fuel_cell_max_hydrogen_pressure", "fuel_cell_max_hydrogen_pressure_probe_id", "fuel_cell_dc_status", "engine_status", "crankshaft_speed", "fuel_consume_rate", "alarm_level", "alarm_sign", "custom_battery_alarm_count", "custom_battery_alarm_list", "custom_motor_alarm_count", "custom_motor_alarm_list", "custom_engine_alarm_count", "custom_engine_alarm_list", "other_alarm_count", "other_alarm_list", "battery_count", "battery_pack_count", "battery_voltages", "battery_temperature_probe_count", "battery_pack_temperature_count", "battery_temperatures", "max_voltage_battery_pack_id", "max_voltage_battery_id", "max_voltage", "min_voltage_battery_pack_id", "min_voltage_battery_id", "min_voltage", "max_temperature_subsystem_id", "max_temperature_probe_id", "max_temperature", "min_temperature_subsystem_id", "min_temperature_probe_id", "min_temperature"
from readings
where alarm_level > 0
