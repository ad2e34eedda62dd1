SELECT * FROM ${device_daily_quality} WHERE null_ratio > 0.15
