"""End-to-end batch jobs that read input from storage and write results back."""
