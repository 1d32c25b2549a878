SELECT response_id, record_index, endpoint, bad_fields FROM ${parts/records} WHERE bad_fields <> ''
