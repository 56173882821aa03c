-- Frames driving on electric power, insulation resistance widened.
select vin, timestamp, voltage, electric_current, insulation_resistance::bigint as insulation_resistance
from readings
where car_status = 1 and execution_mode <> 3 and charge_status = 3
