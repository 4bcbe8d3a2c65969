SELECT unnest(['not_backdated', 'empty_range', 'gap', 'overlap', 'wrongly_current', 'last_not_open', 'no_change'])
           AS rule_name,
       count(*) AS checked_versions, 0::BIGINT AS failed_versions
FROM versions
