-- Seed keywords (no expansion rules by default) with their origin.
SELECT DISTINCT trim(search_keyword) AS keyword, 'seed' AS origin
FROM library_ads WHERE search_keyword IS NOT NULL
