-- Cell-voltage extremes of every frame.
select "vin", "timestamp", "max_voltage_battery_pack_id", "max_voltage_battery_id", "max_voltage", "min_temperature_subsystem_id", "min_voltage_battery_id", "min_voltage"
from readings
