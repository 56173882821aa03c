-- Motor lists of running vehicles.
select vin, timestamp, motor_count, motor_list
from readings
where car_status = 1
