SELECT study_id, experiment, epoch, loss, val_loss, unix_time FROM {{read_epoch_logs}}
