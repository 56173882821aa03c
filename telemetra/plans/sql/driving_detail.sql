-- Running frames with the core fields.
select "vin", "timestamp", "car_status", "charge_status", "execution_mode", "velocity", "mileage", "voltage", "electric_current", "soc", "dc_status", "gear"
from readings
where car_status = 1
