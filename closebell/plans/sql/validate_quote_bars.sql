-- uses: read_quote_feed
WITH checked AS (
    SELECT src_seq, unnest([
        CASE WHEN date IS NULL OR ticker IS NULL THEN 'missing_key' END,
        CASE WHEN isodow(date) IN (6, 7) THEN 'weekend' END,
        CASE WHEN close IS NULL THEN 'missing_close' END,
        CASE WHEN list_bool_or([price <= 0 OR isinf(price) FOR price IN [open, high, low, close]]) THEN 'bad_price' END,
        CASE WHEN high < low OR open < low OR open > high OR close < low OR close > high THEN 'out_of_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END
    ]) AS rule_name, ticker, date
    FROM read_quote_feed
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
