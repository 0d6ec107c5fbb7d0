"""End-to-end jobs that read, transform and write data: publishing, training and the daily run."""
