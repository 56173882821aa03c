-- Cell-voltage extremes of stopped vehicles at a charging pile.
select "vin", "timestamp", "max_voltage_battery_pack_id", "max_voltage_battery_id", "max_voltage", "min_temperature_subsystem_id", "min_voltage_battery_id", "min_voltage"
from readings
where car_status = 2 and charge_status in (1, 4)
