"""Test table builders and naive reference implementations of the jobs. None of them use Spark."""
