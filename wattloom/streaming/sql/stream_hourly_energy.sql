SELECT * FROM ${device_hourly_energy}
