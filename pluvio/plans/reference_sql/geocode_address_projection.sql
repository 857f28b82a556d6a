-- First geocoder result's components, their number, the first short name and its types.
SELECT location AS profile_location,
       CAST(json_extract(data, '$[0].address_components') AS VARCHAR) AS comp,
       CAST(json_array_length(json_extract(data, '$[0].address_components')) AS INTEGER) AS n_components,
       json_extract_string(data, '$[0].address_components[0].short_name') AS shortname,
       from_json(json_extract(data, '$[0].address_components[0].types'), '["VARCHAR"]') AS first_types
FROM geocodes
