-- The channel of each source and medium that is organic or social, in traffic and in sessions alike.
SELECT source, medium,
    CASE
        WHEN medium = 'organic' THEN 'SEO'
        WHEN lower(medium) IN ('cpc', 'ppc') AND regexp_matches(lower(source), 'facebook|^social$') THEN 'Facebook Ads'
        WHEN lower(medium) IN ('cpc', 'ppc') AND regexp_matches(lower(source), 'linkedin') THEN 'LinkedIn'
        WHEN regexp_matches(lower(source), 'facebook|instagram|linkedin|lnkd\.in|^social$') THEN 'Social'
        WHEN lower(medium) = 'social' THEN 'Social'
    END AS known_channel
FROM (SELECT source, medium FROM site_traffic UNION SELECT source, medium FROM web_sessions)
