SELECT * EXCLUDE (last_update_id)
FROM {{stream_channel_upserts}}
