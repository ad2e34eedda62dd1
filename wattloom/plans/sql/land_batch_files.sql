SELECT * EXCLUDE (batch), nullif(batch[1:4], '') AS batch_year, nullif(batch[5:6], '') AS batch_month
FROM (SELECT *, if(starts_with(source_file, 'iot_energy_'), source_file[12:], source_file) AS batch FROM meter_readings)
