SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(seen_at)) AS seen_at) FROM property_crawl
