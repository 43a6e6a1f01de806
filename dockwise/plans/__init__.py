"""The jobs: each subject module holds DataFrame transformations and the
``run_*`` functions that read a data folder and return the job's result."""
