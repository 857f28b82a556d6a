-- Every key, length and range violation of the stored weather.
SELECT id, 'duplicate_key' AS problem FROM location_weather w
    WHERE (SELECT count(*) FROM location_weather v WHERE v.day = w.day AND v.location_id = w.location_id
           AND v.datatype = w.datatype) > 1
UNION ALL SELECT id, 'datatype_too_long' FROM location_weather WHERE length(datatype) > 10
UNION ALL SELECT id, 'location_name_too_long' FROM location_weather WHERE length(location_name) > 100
UNION ALL SELECT id, 'location_id_too_long' FROM location_weather WHERE length(location_id) > 20
UNION ALL SELECT id, 'value_out_of_range' FROM location_weather WHERE abs(value) > 99999.99
