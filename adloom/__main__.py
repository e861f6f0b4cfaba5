from adloom.cli import main

main()
