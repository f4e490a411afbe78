-- uses: city_summary
SELECT all_years, year, all_categories, category, city, revenue
FROM city_summary
QUALIFY revenue = max(revenue) OVER (PARTITION BY all_years, year, all_categories, category)
