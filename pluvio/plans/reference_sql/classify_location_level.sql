-- Level of each cached location by its first geocoder result.
WITH addr AS (
    SELECT location AS profile_location,
           json_extract(data, '$[0].address_components') AS comp,
           json_extract_string(data, '$[0].address_components[0].short_name') AS shortname,
           from_json(json_extract(data, '$[0].address_components'), '[{"types":["VARCHAR"]}]') AS parts
    FROM geocodes
)
SELECT a.profile_location AS location,
       CASE WHEN json_array_length(a.comp) = 1 AND len(list_filter(a.parts, lambda x: coalesce(list_contains(x.types, 'country'), false))) > 0 THEN 'country'
            WHEN len(list_filter(a.parts, lambda x: coalesce(list_contains(x.types, 'administrative_area_level_1'), false))) > 0 AND len(list_filter(a.parts, lambda x: coalesce(list_contains(x.types, 'administrative_area_level_5'), false))) = 0 THEN 'city'
            ELSE 'none' END AS level
FROM addr a
