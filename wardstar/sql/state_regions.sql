-- The states of three Census regions; every other value counts as West.
SELECT unnest(string_split(codes, ' ')) AS state, region
FROM (VALUES ('Northeast', 'CT MA ME NH NJ NY PA RI VT'),
             ('Midwest', 'IA IL IN KS MI MN MO ND NE OH SD WI'),
             ('South', 'AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV')
     ) AS lists(region, codes)
