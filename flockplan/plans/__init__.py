"""End-to-end jobs that validate their input, run the operators and write results under one output directory."""
