"""Transaction logic shared by all jobs: cleaning, fraud flagging and current-state resolution."""
