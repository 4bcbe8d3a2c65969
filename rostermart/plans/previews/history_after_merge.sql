SELECT * EXCLUDE (opened_on) FROM versions
