-- The first twenty cardholders by card number (byte order of the text),
-- ties broken by every other column ascending with nulls first.
SELECT cc_num, first, last, gender, street, city, state, zip, lat, long, job, dob
FROM cardholders
ORDER BY cc_num COLLATE "C" ASC NULLS FIRST, first COLLATE "C" ASC NULLS FIRST,
         last COLLATE "C" ASC NULLS FIRST, gender COLLATE "C" ASC NULLS FIRST,
         street COLLATE "C" ASC NULLS FIRST, city COLLATE "C" ASC NULLS FIRST,
         state COLLATE "C" ASC NULLS FIRST, zip COLLATE "C" ASC NULLS FIRST,
         lat ASC NULLS FIRST, long ASC NULLS FIRST, job COLLATE "C" ASC NULLS FIRST,
         dob COLLATE "C" ASC NULLS FIRST
LIMIT 20
