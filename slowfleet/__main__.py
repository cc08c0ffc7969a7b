from slowfleet.cli import main

main()
