-- uses: daily_price_steps
SELECT *, price / previous_price - 1 AS relative_change, if(relative_change > 0, 'up', 'down') AS direction
FROM daily_price_steps
WHERE round(abs(relative_change), 6) >= 0.1
