SELECT * FROM ${latest_device_status}
