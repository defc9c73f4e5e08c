"""Report plans: pure functions from the inputs and a reporting window to a DataFrame."""
