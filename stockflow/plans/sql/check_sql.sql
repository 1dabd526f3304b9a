SELECT trim(iso_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS code, count(*) AS padded_rows
FROM activity_raw
WHERE iso_code <> trim(iso_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
GROUP BY trim(iso_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
