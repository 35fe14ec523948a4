"""Member billing: the base fee for the membership type, plus a charge for each activity."""
