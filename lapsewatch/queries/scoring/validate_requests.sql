SELECT request_id, len(faults) = 0 AS is_valid, faults FROM ${decoded_requests}
