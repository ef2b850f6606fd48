"""DataFrame -> DataFrame building blocks of the validation and golden build."""
