"""Reports on the stored messages and rule logs for moderators and operators."""
