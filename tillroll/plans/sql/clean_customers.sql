SELECT DISTINCT customer_id, signup_date, nfc_normalize(array_to_string(list_transform(string_split(trim(regexp_replace(city, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')) AS city, nfc_normalize(array_to_string(list_transform(string_split(trim(regexp_replace(country, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')) AS country, nfc_normalize(array_to_string(list_transform(string_split(trim(regexp_replace(region, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')) AS region,
  trim(segment) AS segment, trim(acquisition_channel) AS acquisition_channel
FROM (SELECT DISTINCT * FROM retail_customers)
