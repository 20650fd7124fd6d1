"""DataFrame -> DataFrame operators of the warehouse; none of them does I/O."""
