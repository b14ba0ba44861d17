-- uses: stage_listings, answered_lookups
WITH RECURSIVE tickers AS (
    SELECT DISTINCT ticker FROM stage_listings WHERE ticker IS NOT NULL
), links (one, other) AS (
    SELECT a.ticker, b.ticker FROM stage_listings a JOIN stage_listings b USING (isin)
    UNION SELECT ticker, requested_ticker FROM answered_lookups
    UNION SELECT requested_ticker, ticker FROM answered_lookups
), reached (ticker, relative) AS (
    SELECT ticker, ticker FROM tickers
    UNION
    SELECT r.ticker, other FROM reached r JOIN links ON one = relative JOIN tickers t ON t.ticker = other
)
SELECT ticker, min(relative) AS family, count(*) AS family_size FROM reached GROUP BY ticker
