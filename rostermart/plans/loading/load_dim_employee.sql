-- Surrogate keys have no fixed values, so they are left out.
SELECT * EXCLUDE (opened_on) FROM versions
