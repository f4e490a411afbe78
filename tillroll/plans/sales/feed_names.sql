-- The feeds, so that an empty one still gets a row.
SELECT unnest(['retail_data1', 'retail_data2']) AS data_source
