-- Fact rows of 2024 and 2025.
SELECT * FROM trade_fact WHERE year IN (2024, 2025)
