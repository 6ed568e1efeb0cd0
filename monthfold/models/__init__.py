"""Models trained on compact rows. Features are computed in Spark; only fitted parameters are collected."""
