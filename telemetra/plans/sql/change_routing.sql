-- Envelopes of the two synced tables with their source table.
select seq, op, before, after, source."table" as source_table
from car_changes
where source."table" in ('car_info', 'car_date_code')
