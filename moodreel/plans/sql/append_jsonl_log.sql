SELECT * FROM {{stream_append_epoch_logs}}
