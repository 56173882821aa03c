-- Battery electrics: core fields and insulation resistance of every frame.
select "vin", "timestamp", "car_status", "charge_status", "execution_mode", "velocity", "mileage", "voltage", "electric_current", "soc", "dc_status", "gear", "insulation_resistance"
from readings
