"""Sources: table reads, the training CSV and the sign-up topic."""
