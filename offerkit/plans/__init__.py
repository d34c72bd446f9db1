"""Jobs: training, scoring and store maintenance built from the operators."""
