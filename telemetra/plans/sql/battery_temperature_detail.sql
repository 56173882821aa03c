-- Battery temperature extremes of every frame.
select "vin", "timestamp", "car_status", "charge_status", "execution_mode", "velocity", "mileage", "voltage", "electric_current", "soc", "dc_status", "gear", "max_temperature_subsystem_id", "max_temperature_probe_id", "max_temperature", "min_temperature_subsystem_id", "min_temperature_probe_id", "min_temperature"
from readings
