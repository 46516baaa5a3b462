-- Every loop through two coins, of which the best per exchange, hour and pair of currencies stays.
WITH q AS (
  SELECT exchange_id, base_asset, quote_asset, date_trunc('hour', updated_at) AS hour_start,
         price_unconverted * (1 + spread / price / 2) AS ask, price_unconverted * (1 - spread / price / 2) AS bid
  FROM markets
  WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND quote_asset IS NOT NULL AND updated_at IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(price_unconverted) AND price_unconverted > 0 AND spread >= 0 AND spread < price
  QUALIFY row_number() OVER (PARTITION BY exchange_id, base_asset, quote_asset, date_trunc('hour', updated_at)
                             ORDER BY updated_at DESC, snapshot_id DESC) = 1
)
SELECT a.exchange_id, a.hour_start, a.quote_asset AS currency_a, b.quote_asset AS currency_b, a.base_asset AS asset_out,
       c.base_asset AS asset_back, b.bid / a.ask * (d.bid / c.ask) AS amount_back
FROM q a
JOIN q b ON b.exchange_id = a.exchange_id AND b.hour_start = a.hour_start AND b.base_asset = a.base_asset AND b.quote_asset > a.quote_asset
JOIN q c ON c.exchange_id = a.exchange_id AND c.hour_start = a.hour_start AND c.quote_asset = b.quote_asset
JOIN q d ON d.exchange_id = a.exchange_id AND d.hour_start = a.hour_start AND d.base_asset = c.base_asset AND d.quote_asset = a.quote_asset
QUALIFY row_number() OVER (PARTITION BY a.exchange_id, a.hour_start, a.quote_asset, b.quote_asset
                           ORDER BY amount_back DESC, a.base_asset, c.base_asset) = 1
