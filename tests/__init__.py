import os

# Spark's Python workers run matrix multiplication single-threaded. The reference implementations
# in the tests must do the same, or their floating-point sums differ in the last digit.
os.environ["OMP_NUM_THREADS"] = "1"
