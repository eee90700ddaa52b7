-- Seeded countries numbered 1..n in order of the upper-case code.
SELECT row_number() OVER (ORDER BY upper(code)) AS id, name, code, language FROM country_seed
