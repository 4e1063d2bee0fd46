-- Traffic from unpaid search results.
FROM site_traffic WHERE medium = 'organic'
