SELECT silver.*, bar_id FROM silver JOIN bars USING (ticker, date)
