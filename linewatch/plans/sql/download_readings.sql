SELECT vendor, host, subscriber, clock, download_bps, make_timestamp(clock * 1000000) AS read_at
FROM subscriber_rates WHERE download_bps IS NOT NULL
