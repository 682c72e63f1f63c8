"""DataFrame -> DataFrame building blocks. They know nothing about where tables live."""
