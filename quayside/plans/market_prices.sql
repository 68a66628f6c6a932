-- uses: stg_market_prices
SELECT *, (prix * 100)::BIGINT AS cents FROM stg_market_prices WHERE prix > 0 AND devise = 'MAD'
