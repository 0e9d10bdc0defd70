-- The texts of the customer log and of all messages that are email addresses, with their normal form.
SELECT email, split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) AS normal_email
FROM (SELECT email FROM customer_log UNION SELECT text FROM message_fields)
WHERE len(string_split(email, '@')) = 2
  AND contains(split_part(email, '@', 2), '.')
  AND list_bool_and([regexp_full_match(run, '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+')
                     FOR run IN string_split(split_part(email, '@', 1), '.')])
  AND list_bool_and([regexp_full_match(host, '[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?')
                     FOR host IN string_split(split_part(email, '@', 2), '.')])
