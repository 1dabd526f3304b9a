SELECT * FROM activity_raw WHERE iso_code IS NULL
