"""Jobs that fit models on the training period and evaluate them on later periods."""
