SELECT school_year, district_code, school_code, k AS school_key,
       CAST(length(k) AS INTEGER) AS key_length
FROM (SELECT *, district_code || lpad(CAST(CAST(round_even(school_code, 0) AS BIGINT) AS VARCHAR), 3, '0') AS k
      FROM enrollment) t
