SELECT row_id, id, host_response_rate FROM listings WHERE host_response_rate >= 0 AND NOT isnan(host_response_rate)
